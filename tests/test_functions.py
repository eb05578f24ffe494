"""Column functions on small hand-made rows, including the awkward ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions import arrays as A
from quarry.functions.labels import delay_bands, on_time_status
from quarry.functions.parsing import (is_int_text, month_of_code, parse_date, parse_date_code, parse_date_time_12h,
                                      parse_int_text)
from quarry.operators.aggregates import mean_decimal


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_parse_date_exact_shape(spark):
    got = _one(spark, ["07/09/2021", "7/9/2021", "02/29/2024", "02/29/2023", "13/01/2020", None, " 07/09/2021"],
               "t string", parse_date("t"))
    assert got == [dt.datetime(2021, 7, 9), None, dt.datetime(2024, 2, 29), None, None, None, None]


def test_parse_12_hour_clock(spark):
    got = _one(spark, ["01/01/2024 12:00:00 AM", "01/01/2024 12:30:00 PM", "01/01/2024 05:00:00 PM",
                       "01/01/2024 00:10:00 AM", "01/01/2024 13:00:00 PM", "01/01/2024 5:00:00 PM", None],
               "t string", parse_date_time_12h("t"))
    assert got == [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 12, 30), dt.datetime(2024, 1, 1, 17, 0),
                   None, None, None, None]


def test_parse_date_code(spark):
    got = _one(spark, ["02291230", "01010005", "0101000", "02301200", "01012400", "01011260", "0101120a", None],
               "t string", parse_date_code("t", 2024))
    assert got == [dt.datetime(2024, 2, 29, 12, 30), dt.datetime(2024, 1, 1, 0, 5), None, None, None, None, None,
                   None]
    assert _one(spark, ["02291230"], "t string", parse_date_code("t", 2023)) == [None]


def test_parsed_type_has_no_time_zone(spark):
    df = spark.createDataFrame([("02291230",)], "t string").select(parse_date_code("t", 2024).alias("ts"))
    assert df.schema["ts"].dataType.simpleString() == "timestamp_ntz"


def test_month_of_code(spark):
    assert _one(spark, ["0101", "1x01", "x1", "1", None], "t string", month_of_code("t")) == [1, None, None, None,
                                                                                             None]


def test_integer_text(spark):
    # Made-up texts, several deliberately malformed (decimal point, thousands separator, full-width digits).
    values = [" 12 ", "+7", "-3", "1,205", "12.0", "NA", "", None, "2147483647", "2147483648", "-2147483648",
              "１２", "\t5"]
    assert _one(spark, values, "t string", parse_int_text("t")) == [
        12, 7, -3, None, None, None, None, None, 2147483647, None, -2147483648, None, None]
    assert _one(spark, values, "t string", is_int_text("t")) == [
        True, True, True, False, False, False, False, False, True, False, True, False, False]


def test_delay_bands_first_match_wins(spark):
    delays = [-1, 0, 1, 10, 11, 59, 60, 119, 120, 360, 361, None]
    assert _one(spark, delays, "d int", delay_bands(F.col("d"))) == [
        "Early", "No Delays", "Tolerable Delays", "Tolerable Delays", "Tolerable Delays", "Tolerable Delays",
        "Short Delays", "Short Delays", "Long Delays", "Long Delays", "Very Long Delays", "Early"]
    assert _one(spark, [9, 10, 11, None], "d int", on_time_status(F.col("d"))) == [
        "on-time", "on-time", "delayed", "delayed"]


def test_array_operations_on_reference_rows(spark):
    rows = [([35, 36, 32, 30, 40, 42, 38],), ([31, 32, 34, 55, 56],), ([-1, None, 38],), ([],), (None,),
            ([-7, -8],)]
    df = spark.createDataFrame(rows, "c array<int>")
    out = df.select(A.to_fahrenheit("c"), A.above("c", 38), A.contains_value("c", 38), A.mean_fahrenheit("c"),
                    A.distinct_elements("c"), A.sorted_elements("c")).collect()
    assert list(out[0]) == [[95, 96, 89, 86, 104, 107, 100], [40, 42], True, 96, [35, 36, 32, 30, 40, 42, 38],
                            [30, 32, 35, 36, 38, 40, 42]]
    assert list(out[1])[:4] == [[87, 89, 93, 131, 132], [55, 56], False, 105]
    assert list(out[2])[:4] == [[31, None, 100], [], True, None]
    assert list(out[3])[:4] == [[], [], False, None]
    assert list(out[4]) == [None, None, None, None, None, None]
    # Truncation toward zero: -7 * 9 = -63, div 5 = -12, + 32 = 20; mean of [-7, -8] is -15 div 2 = -7.
    assert list(out[5])[:4] == [[20, 18], [], False, 20]


def test_contains_is_three_valued(spark):
    got = _one(spark, [[1, None], [38, None], [1, 2]], "c array<int>", A.contains_value("c", 38))
    assert got == [None, True, False]


def test_mean_decimal_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (0, 0), (None, 0), (10**15 + 5, 10**15)],
                               "s bigint, n bigint")
    got = [r[0] for r in df.select(mean_decimal(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), Decimal("0.67"), None, None, Decimal("1.00")]


def test_mean_decimal_survives_huge_sums(spark):
    # 9e17 * 200 would overflow 64-bit arithmetic; the mean itself is small.
    df = spark.createDataFrame([(9 * 10**17, 10**14)], "s bigint, n bigint")
    got = df.select(mean_decimal(F.col("s"), F.col("n"), precision=20)).first()[0]
    assert got == Decimal("9000.00")


def test_trailing_line_break_is_not_accepted(spark):
    from quarry.plans.arrivals import arrival_checks
    from quarry.operators.validation import conform

    assert _one(spark, ["12\n", "12"], "t string", parse_int_text("t")) == [None, 12]
    assert _one(spark, ["01011230\n"], "t string", parse_date_code("t", 2024)) == [None]
    assert _one(spark, ["07/09/2021\n"], "t string", parse_date("t")) == [None]
    assert _one(spark, ["01/01/2024 12:00:00 AM\n"], "t string", parse_date_time_12h("t")) == [None]
    rows = spark.createDataFrame([("01011230", "SEA\n", "SFO", "1", "2")],
                                 "date string, origin string, destination string, delay string, distance string")
    assert conform(rows, arrival_checks()).first().reason == "bad_origin"


def test_seconds_end_at_59(spark):
    rows = spark.createDataFrame([("01/02/2024 10:15:59 AM",), ("01/02/2024 10:15:60 AM",)], "t string")
    assert [r.ts is None for r in rows.select(parse_date_time_12h("t").alias("ts")).collect()] == [False, True]
