import datetime as dt

import pytest

from faregate.functions.dates import file_month, parse_dmy, parse_dmy_value

CASES = [
    ("21-11-2023", dt.date(2023, 11, 21)),
    ("2023-11-21", None),
    ("01-12-1959", dt.date(1959, 12, 1)),
    ("01-10-2020", dt.date(2020, 10, 1)),
    ("1-2-2023", dt.date(2023, 2, 1)),
    ("29-02-2020", dt.date(2020, 2, 29)),
    ("29-02-2021", None),
    ("31-02-2023", None),
    ("01-13-2020", None),
    ("21-11-23", None),
    (" 21-11-2023", None),
    ("01/02/2020", None),
    ("", None),
    (None, None),
]


def test_parse_dmy_column(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "raw string")
    got = {r["raw"]: r["d"] for r in df.select("raw", parse_dmy(df["raw"]).alias("d")).collect()}
    for text, expected in CASES:
        assert got[text] == expected, text


def test_parse_dmy_value():
    assert parse_dmy_value("1-2-2023") == dt.date(2023, 2, 1)
    for bad in ("2023-11-21", "31-02-2023", "21-11-23", "", "01-01-0000"):
        with pytest.raises(ValueError):
            parse_dmy_value(bad)


def test_file_month(spark):
    df = spark.createDataFrame(
        [("yellow_tripdata/2021/03.parquet",), ("x/2020/13.parquet",), ("nothing",)], "p string"
    )
    got = [r[0] for r in df.select(file_month(df["p"])).collect()]
    assert got == [dt.date(2021, 3, 1), None, None]


def _python_dmy(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", text):
        return None
    day, month, year = (int(p) for p in text.split("-"))
    try:
        return dt.date(year, month, day) if year > 0 else None
    except ValueError:
        return None


def test_parse_dmy_matches_python_on_random_texts(spark):
    import random

    rng = random.Random(17)
    texts = []
    for _ in range(400):
        day = str(rng.randint(0, 32)).zfill(rng.choice([1, 2]))
        month = str(rng.randint(0, 13)).zfill(rng.choice([1, 2]))
        year = rng.choice(["2020", "2021", "1900", "2000", "2023", "0000", "20", "02024"])
        sep = rng.choice(["-", "-", "-", "/"])
        pad = rng.choice(["", "", "", " "])
        texts.append(f"{pad}{day}{sep}{month}{sep}{year}")
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(parse_dmy(df["raw"])).collect()]
    assert got == [_python_dmy(t) for t in texts]
