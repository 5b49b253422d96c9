"""Secret search. All credentials are made up for the test."""

from __future__ import annotations

import random
from math import log10
from string import ascii_letters, ascii_lowercase, digits

import pytest
from pyspark.sql import functions as F

from sessionkit.llm.secrets import (
    _LOOKALIKE,
    COMMON_WORDS,
    _character_cost,
    _parts,
    find_secrets,
    guess_cost,
    is_random,
    mask_secrets,
    secret_spans,
    without_secrets,
)

HEX = "0123456789abcdef01234567"
KEY = "AKIA" + "ABCDEFGH12345678"


def test_known_shapes():
    text = f'é Password="hunter22" {KEY} {HEX} token: abc api-key = abcdef apikey=a.b-c_d/e'
    found = [(k, text[s:e]) for k, s, e in find_secrets(text)]
    assert found == [
        ("assign", 'Password="hunter22'),
        ("access", KEY),
        ("hex", HEX),
        ("assign", "apikey=a.b-c_d/e"),
    ]


def test_failing_matches_use_up_their_text():
    assert find_secrets("secret=token: abcdefgh") == []
    assert find_secrets("ſecret=abcdefgh") == []
    assert find_secrets(HEX[:23] + " " + KEY[:19]) == []
    assert [s[0] for s in find_secrets(f"token={HEX}")] == ["assign", "hex"]


def test_guess_cost_prefers_patterns():
    easy = ["password", "P4ssw0rd", "qwertyuiop", "aaaaaaaaaaaa", "20240131", "summer2024", "abcabcabcabc", "settings"]
    hard = ["x7Kp9!qLm2Zt", "9fQ2-vR8w_Lk3", "tY6#bN0@sW5x"]
    assert max(map(guess_cost, easy)) < 10 < 12 < min(map(guess_cost, hard))
    assert guess_cost("") == 0


def test_costly_values_behind_weak_hints():
    assert [s[0] for s in find_secrets("auth: x7Kp9!qLm2Zt and pwd=summer2024 key = background")] == ["guess"]
    assert find_secrets("The author: somebody, see chapter: seventeen") == []


def test_whole_values_behind_every_name():
    for text in [
        'password="x7Kp9!qLm2Zt"',
        "password=hunter2!Xk9#vQ",
        "api_key=abcdef!x7Kp9!qLm2Zt",
        "Bearer eyJhbGciOi.J9x7Kp9qLm2Zt",
        "login: password: x7Kp9!qLm2Zt",
    ]:
        assert mask_secrets(f"Authorization: {text} end").replace('"', "").endswith("[secret] end")
        assert "guess" in [s[0] for s in find_secrets(text)]
    assert [s[0] for s in find_secrets("password=hunter2!Xk9#vQ")] == ["assign", "guess"]
    assert find_secrets("The bearer certificates and a secret: something") == [("assign", 30, 47)]


def test_random_values_of_eight_characters():
    rng = random.Random(5)
    for alphabet, share in [(ascii_letters + digits, 0.97), (ascii_lowercase + digits, 0.75)]:
        made = ["".join(rng.choices(alphabet, k=8)) for _ in range(500)]
        assert sum(bool(find_secrets(f"pwd={v}")) for v in made) > share * 500
    assert mask_secrets("pwd=x7Kp9!qL") == "[secret]"
    for easy in ["background", "Background2024", "20240131", "31.12.1999", "qwertyuiop", "P4ssw0rd1", "BACKGROUND", "Settings12"]:
        assert find_secrets(f"pwd={easy}") == []


def test_cost_stops_at_enough():
    for value in ["summer2024", "x7Kp9!qLm2Zt", "aaaa-bbbb-cccc", "qwertyuiop!"]:
        assert guess_cost(value, enough=6.0) == min(6.0, guess_cost(value))


def test_long_values_and_many_findings():
    assert find_secrets("auth=" + "=" * 300_000) == []
    assert [s[0] for s in find_secrets("auth=" + "x7Kp9!qLm2Zt" * 30_000)] == ["guess"]
    many = find_secrets("api_key=abcdefgh pwd=x7Kp9!qLm2Zt\n" * 20_000)
    assert [s[0] for s in many] == ["assign", "guess"] * 20_000


def test_columns(spark):
    texts = [None, "", "clean text", f"a password={HEX}\nb", "word " * 50_000 + KEY]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = frame.select("id", secret_spans(F.col("text")).alias("s"), without_secrets(F.col("text")).alias("t")).orderBy("id").collect()
    assert [len(r.s) for r in got] == [0, 0, 0, 2, 1]
    assert [r.t for r in got[:4]] == [None, "", "clean text", "a [secret]\nb"]
    assert got[4].t == "word " * 50_000 + "[secret]" == mask_secrets(texts[4])


def test_values_made_of_words():
    for text in [
        "key: value_of_setting_one",
        "pin: see.the.manual",
        "login: somebody@example.com",
        "key=operator.itemgetter(1)",
        "auth = request.headers.get('Accept')",
        "pwd: my-production-database",
    ]:
        assert find_secrets(text) == []
    assert [s[0] for s in find_secrets("auth=user=7&key=settings&pin=x7Kp9!qLm2Zt")] == ["guess"]
    assert find_secrets("auth=" + "key=" * 100_000) == []
    assert is_random("value_of_setting_one." * 50 + "x7Kp9!qLm2Ztv8Rw" * 3)


def test_guess_cost_is_that_of_the_cheapest_segmentation():
    ranks = {w: log10(rank + 1) for rank, w in enumerate(COMMON_WORDS, 1)}

    def cheapest(value: str) -> float:
        """Every way to cut the value, by recursion over its first part."""
        lower = value.lower()
        plain = lower.translate(_LOOKALIKE)

        def rest(at: int) -> float:
            if at == len(value):
                return 0.0
            seen = plain if value[at].isalpha() else lower
            parts = _parts(value, seen, at, ranks, _character_cost(value))
            return min(cost + (end > at + 1) * 0.5 + rest(end) for end, cost in parts)

        return rest(0)

    rng = random.Random(8)
    for _ in range(300):
        pieces = ["pass", "word", "2024", "x7", "aaa", "qwer", "Tree", "!", "abab", "key"]
        value = "".join(rng.choices(pieces, k=rng.randint(1, 4)))
        assert guess_cost(value) == pytest.approx(cheapest(value))


def test_known_shapes_agree_with_plain_search():
    """Characters are read one by one, without patterns."""
    rng = random.Random(9)
    names = ["password", "passwd", "secret", "token", "api_key", "apikey"]
    for _ in range(300):
        text = "".join(rng.choices(["token", "Secret", "api_key", "=", ": ", '"', "abc123", "a", " ", "!", "f" * 12, "AKIA", "B" * 9], k=12))
        expected, at = [], 0
        while at < len(text):
            name = next((n for n in names if text[at:].lower().startswith(n)), None)
            end = at + len(name or "")
            if name:
                end += text[end : end + 1] in ('"', "'") and text[end : end + 1] != ""
                while text[end : end + 1] == " ":
                    end += 1
                sign = text[end : end + 1] in (":", "=") and text[end : end + 1] != ""
                end += 1
                while text[end : end + 1] == " ":
                    end += 1
                end += text[end : end + 1] in ('"', "'") and text[end : end + 1] != ""
                value = end
                while end < len(text) and (text[end].isalnum() or text[end] in "+/_.=-"):
                    end += 1
                name = sign and end > value
            if not name:
                at += 1
                continue
            if end - value >= 6:
                expected.append(("assign", at, end))
            at = end
        for kind, chars, prefix, least in [("access", ascii_letters[26:] + digits, "AKIA", 20), ("hex", "0123456789abcdef", "", 24)]:
            at = 0
            while at < len(text):
                end = at
                if text.startswith(prefix, at):
                    end += len(prefix)
                    while end < len(text) and text[end] in chars:
                        end += 1
                if end - at >= least:
                    expected.append((kind, at, end))
                at = max(end, at + 1)
        assert sorted(s for s in find_secrets(text) if s[0] != "guess") == sorted(expected)


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, f"token={HEX}")] * 3, "id int, text string")
    assert [len(r[0]) for r in rows.select(secret_spans(F.col("text"))).collect()] == [2, 2, 2]
    assert rows.limit(0).select(secret_spans(F.col("text")), without_secrets(F.col("text"))).collect() == []
