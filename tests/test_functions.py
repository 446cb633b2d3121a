from __future__ import annotations

from datetime import UTC, date, datetime
from fractions import Fraction

from pyspark.sql import functions as F

from birthroll.functions.feed import (
    classify_filename,
    parse_strict_integer,
    year_from_filename,
)
from birthroll.functions.measures import (
    decade_of,
    exact_fraction_key,
    narrow_total,
    utc_date,
)
from birthroll.functions.spelling import fold_label, sound_key
from birthroll.session import local_table, session_setting


def evaluate(spark, column_fn, values, value_type: str = "string") -> dict:
    df = local_table(spark, [(value,) for value in values], f"value {value_type}")
    return dict(
        zip(values, [row[0] for row in df.select(column_fn(F.col("value"))).collect()])
    )


def test_year_from_filename_uses_last_four_digits_with_a_character_on_each_side(spark):
    expected = {
        "yob1984.txt": 1984,
        "yob1990_2024.txt": 2024,
        "yob01984.csv": 1984,
        "yob19845": 1984,
        "yob1990": None,
        "yob.txt": None,
    }
    assert evaluate(spark, year_from_filename, expected) == expected


def test_classify_filename_is_case_sensitive(spark):
    expected = {
        "yob1984.txt": "national",
        "YOB1984.txt": "state",
        "yob1984.pdf": "skipped",
        "NOTES.PDF": "state",
    }
    assert evaluate(spark, classify_filename, expected) == expected


def test_parse_strict_integer_accepts_only_plain_integers(spark):
    expected = {" +007 ": 7, "-32768": -32768, "0" * 30 + "1": 1}
    expected |= dict.fromkeys(
        ["32768", "7.0", "1e3", "\t7", "7\n", "- 7", "\u0667", "", None]
    )
    assert (
        evaluate(spark, lambda col: parse_strict_integer(col, "smallint"), expected)
        == expected
    )


def test_narrow_total_returns_null_on_int32_overflow(spark):
    expected = {2**31 - 1: 2**31 - 1, 2**31: None, -(2**31) - 1: None}
    assert evaluate(spark, narrow_total, expected, "bigint") == expected


def test_decade_rounds_down_including_negative_years(spark):
    expected = {1999: 1990, 2000: 2000, -1: -10, -32768: -32770}
    assert evaluate(spark, decade_of, expected, "smallint") == expected


def test_fraction_key_preserves_order_beyond_double_precision(spark):
    scale = 10**17
    fractions = [
        (1, 3),
        (scale, 3 * scale),
        (scale + 1, 3 * scale + 2),
        (scale, 3 * scale + 1),
        (5, 5),
        (0, 9),
    ]
    df = local_table(spark, fractions, "part bigint, whole bigint")
    keys = [
        row[0] for row in df.select(exact_fraction_key(df.part, df.whole)).collect()
    ]
    exact = [Fraction(*fraction) for fraction in fractions]
    assert [sorted(keys).index(key) for key in keys] == [
        sorted(exact).index(x) for x in exact
    ]


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        datetime(2025, 3, 1, 0, 30, tzinfo=UTC): date(2025, 3, 1),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC): date(1969, 12, 31),
    }
    with session_setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        assert evaluate(spark, utc_date, expected, "timestamp") == expected


def test_label_normalization_preserves_accents_and_inner_spaces(spark):
    expected = {
        " ZOE\u0308 ": "zo\u00eb",
        "Mary Ann": "mary ann",
        "\tAda": "\tada",
        None: None,
    }
    assert evaluate(spark, fold_label, expected) == expected


def test_only_homophones_share_a_phonetic_key(spark):
    groups = [
        ["Kaitlyn", "Caitlin", "Kaytlinn"],
        ["Sophia", "Sofia", "SOF\u00cdA "],
        ["Sara", "Sarah"],
        ["Christina", "Kristina", "Cristyna"],
        ["Ashley", "Ashlee", "Ashleigh"],
        ["Eric", "Erik", "Erick"],
        ["Ann", "Anne"],
        ["Anna", "Ana"],
        ["Alexa"],
        ["Alexis"],
        ["Alexander"],
        ["Alexandra"],
        ["Jean"],
        ["Joan"],
        ["1"],
        ["2"],
    ]
    keys = evaluate(spark, sound_key, [label for labels in groups for label in labels])
    assert [len({keys[label] for label in labels}) for labels in groups] == [1] * len(
        groups
    )
    assert len(set(keys.values())) == len(groups)


def test_phonetic_key_matches_common_names_by_pronunciation(spark):
    homophones = """
        Aiden/Aidan Aiden/Ayden Megan/Meghan Nicholas/Nicolas Zachary/Zackary Catherine/Kathryn
        Katharine/Katherine Jason/Jayson Jaden/Jayden Caden/Kaiden Mason/Maison Katelyn/Caitlin
        Jane/Jayne Kate/Cait James/Jaymes Brian/Bryan Alan/Allen Karen/Caryn Devin/Devon
        Jackson/Jaxon Philip/Phillip Michelle/Michele Nicole/Nichole Chloe/Khloe Claire/Clare
        Brooke/Brook Lynn/Lynne Kathleen/Cathlene Christine/Kristeen Kristin/Christen Hailey/Haylee
        Shawn/Shaun Mark/Marc Jacob/Jakob Lucas/Lukas Isabel/Izabel Elaine/Elayne Joanne/Joann
        Dylan/Dillon
    """.split()
    non_homophones = """
        Jack/Jake Mary/Marie Rose/Ross Jan/Jane Dan/Dane Mick/Mike Kat/Kate Cal/Cale Pet/Pete
        Dan/Don Jan/Jon Dean/Dan Dean/Din Jean/Jen Joan/Joanne Daniel/Danielle Gabriel/Gabrielle
        Christine/Kristin Carolyn/Caroline Maria/Mario Julia/Julian Paul/Paula Eric/Erica Ella/Emma
        Luke/Luck Kyle/Kill Miles/Mills Rob/Robe Charles/Carl Chad/Cade Richard/Ricardo Sam/Sal
        Seth/Set Jason/Mason Alan/Ellen Martin/Marvin Michael/Michelle Tim/Tom
    """.split()
    keys = evaluate(
        spark, sound_key, sorted({*"/".join(homophones + non_homophones).split("/")})
    )
    matched_pairs = [
        pair
        for pair in homophones + non_homophones
        if len({keys[name] for name in pair.split("/")}) == 1
    ]
    assert matched_pairs == homophones
