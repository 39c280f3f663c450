"""Tests for leaf field conversion and validation. The malformed values are deliberately synthetic."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from launchyard.feed import records
from launchyard.functions.conversions import validation_errors
from launchyard.model import LAUNCH_RECORDS, LEAF_FIELDS
from launchyard.plans.screening import VALIDATED_RECORDS, quarantine_bad_records
from tests.support import by_hand
from tests.support.builders import record
from tests.support.compare import assert_rows

NUMBERS = [
    *[
        "0",
        "-0",
        "+7",
        "007",
        " 12 ",
        "\t12",
        "12\n",
        "1 2",
        "1,2",
        ",",
        "+",
        "--1",
        "١٢",
        "0x1F",
    ],
    *["2147483647", "2147483648", "-2147483648", "-2147483649", "0" * 30 + "5"],
    *["9223372036854775807", "9223372036854775808", "-9223372036854775808"],
    *["12.0", "1.", ".5", "1e3", "1E+3", "1e", "1f", "1d", "1e-60", "3.4e38", "3.5e38"],
    *["NaN", "nan", " NaN", "Infinity", "-inf", "1_000"],
]
TIMES = [
    *(
        f"2021-{month:02}-{day:02}T00:00:00Z"
        for month in range(14)
        for day in (0, 28, 29, 30, 31)
    ),
    *(f"{year}-02-29T00:00:00" for year in ("1900", "2000", "2020", "0000")),
    *(
        f"2021-03-14T{time}"
        for time in ("02:30:00", "24:00:00", "23:60:00", "23:59:60", "2:30:00")
    ),
    *(
        f"2021-03-14T02:30:00{suffix}"
        for suffix in (".", ".1", ".123456", ".1234567", "z", "Z ", "Z\n")
    ),
    *(
        f"2021-12-31T23:30:00{zone}"
        for zone in ("+09:00", "-05:30", "+0900", "+09", " UTC")
    ),
    *[
        "2021",
        "2021-03-14",
        "2021-03-14 02:30:00",
        "1582-10-10T00:00:00",
        "9999-12-31T23:59:59",
    ],
]
TEXTS = [
    None,
    "",
    " ",
    "ABCDE",
    "ABCDE  ",
    " ABCDE",
    "ABCDE\t",
    "🚀" * 5,
    "🚀" * 255,
    "é" * 256,
]


def check_each_leaf_alone(spark, values):
    """Check conversion and validation of each value in each leaf field of an otherwise valid record."""
    cases = [(field, value) for field in LEAF_FIELDS for value in values]
    rows = [
        record(seq, **{field.name: value}) for seq, (field, value) in enumerate(cases)
    ]
    raw_df = spark.createDataFrame(rows, LAUNCH_RECORDS.schema)
    converted_df = records.convert_records(
        raw_df.selectExpr("*", f"{validation_errors()} AS reasons"), "reasons"
    )
    for row in converted_df.toArrow().to_pylist():
        field, value = cases[row["seq"]]
        expected = by_hand.convert(field, value)
        error = by_hand.get_validation_error(field, value)
        assert row[field.name] == (None if error == "malformed" else expected), (
            field.name,
            value,
        )
        assert row["reasons"] == (f"{field.name}:{error}" if error else ""), (
            field.name,
            value,
        )


def test_converts_and_validates_edge_cases(spark):
    check_each_leaf_alone(spark, NUMBERS + TIMES + TEXTS)


_TIMESTAMP_LIKE_PATTERN = (
    r"[012][0-9]{3}-[01][0-9]-[0-3][0-9]T[0-2][0-9](:[0-6][0-9]){2}(\.[0-9]{0,7})?Z?"
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789+-.eE ,", max_size=6), min_size=30, max_size=30, unique=True
    ),
    st.lists(
        st.from_regex(_TIMESTAMP_LIKE_PATTERN, fullmatch=True),
        min_size=10,
        max_size=10,
        unique=True,
    ),
)
def test_converts_and_validates_generated_values(spark, numbers, timestamps):
    check_each_leaf_alone(spark, numbers + timestamps)


def test_load_timestamp_rounds_up_to_whole_second(spark, data):
    rounded_timestamps = {
        datetime(2026, 3, 8, 2, 30): datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 8, 1, 59, 59, 1): datetime(2026, 3, 8, 2),
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1970, 1, 1),
    }
    data_dir = data(
        launch_records=[
            record(seq, timestamp) for seq, timestamp in enumerate(rounded_timestamps)
        ]
    )
    cleaned_df = records.clean_records(spark, data_dir)
    assert_rows(
        cleaned_df.select("seq", "last_updated_db"),
        enumerate(rounded_timestamps.values()),
    )


def test_quarantine_preserves_invalid_records(spark, data, warehouse):
    invalid_record = record(2, launch_time="soon", country_code="SIXSIX") | {
        "rocket": None
    }
    data_dir = data(
        launch_records=[
            record(1),
            invalid_record,
            invalid_record,
            record(3) | {"pad": None},
        ]
    )
    quarantine_bad_records(spark, data_dir, warehouse.root)
    quarantine_df = spark.read.parquet(
        f"{warehouse.folder(VALIDATED_RECORDS)}/accepted=false"
    )
    assert_rows(
        quarantine_df.select("seq", "net", "reasons"),
        [
            (
                2,
                "soon",
                "country_code:too_long,launch_time:malformed,rocket_id:missing",
            ),
            (3, record(3)["net"], "location_id:missing,pad_id:missing"),
        ],
    )
