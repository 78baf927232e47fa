"""The raw-value parsers against brute-force Python versions on random texts, odd ones included."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from stoplens.functions import parse_date, parse_flag, parse_time, truncated_int

ALPHABET = "0123456789:/-. +x"


def random_texts(seed: int, n: int = 3000) -> list[str]:
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        texts.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 11))))
    # Well-formed values with random fields, so valid inputs are common too.
    for _ in range(n):
        texts.append(f"{rng.randint(0, 30)}:{rng.randint(0, 70):02d}" + (f":{rng.randint(0, 70):02d}" if rng.random() < 0.5 else ""))
        texts.append(f"{rng.randint(1990, 2030)}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}")
        texts.append(f"{rng.randint(0, 13)}/{rng.randint(0, 32)}/{rng.randint(1990, 2030)}")
        texts.append(rng.choice(["", " ", "-", "+"]) + str(rng.randint(0, 3 * 10**9)) + rng.choice(["", ".", ".5", ".99"]) + rng.choice(["", " "]))
    return texts


def spark_values(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    return [r[1] for r in df.select("i", fn(F.col("t"))).orderBy("i").collect()]


def brute_time(t: str):
    m = re.fullmatch(r"(\d{1,2}):([0-5]\d)(?::([0-5]\d))?", t)
    if not m or int(m.group(1)) > 23:
        return None
    return f"{int(m.group(1)):02d}:{m.group(2)}:{m.group(3) or '00'}"


def brute_date(t: str):
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        y, mo, d = int(t[:4]), int(t[5:7]), int(t[8:])
    elif re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t):
        mo, d, y = (int(x) for x in t.split("/"))
    else:
        return None
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def brute_int(t: str):
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", t):
        return None
    try:
        value = int(Decimal(t.strip()))
    except InvalidOperation:
        return None
    return value if -(2**31) <= value < 2**31 else None


def test_parse_time_matches_brute_force(spark):
    texts = random_texts(1)
    assert spark_values(spark, texts, parse_time) == [brute_time(t) for t in texts]


def test_parse_date_matches_brute_force(spark):
    texts = random_texts(2)
    assert spark_values(spark, texts, parse_date) == [brute_date(t) for t in texts]


def test_truncated_int_matches_brute_force(spark):
    texts = random_texts(3)
    assert spark_values(spark, texts, truncated_int) == [brute_int(t) for t in texts]


def test_parse_flag_matches_brute_force(spark):
    rng = random.Random(4)
    words = ["true", "t", "yes", "y", "1", "false", "f", "no", "n", "0", "2", "maybe", "Y?", "", "ye", "tru"]
    texts = []
    for _ in range(2000):
        w = rng.choice(words)
        w = "".join(c.upper() if rng.random() < 0.5 else c for c in w)
        texts.append(" " * rng.randint(0, 2) + w + " " * rng.randint(0, 2))

    def brute(t):
        w = t.strip(" ").lower()
        return True if w in {"true", "t", "yes", "y", "1"} else False if w in {"false", "f", "no", "n", "0"} else None

    assert spark_values(spark, texts, parse_flag) == [brute(t) for t in texts]
