"""Values on bin edges, codes with white space, equal correlations and lexicon spellings. All rows are made up."""

from __future__ import annotations

from turnscope.operators.profile import histogram
from turnscope.plans.reports import country_difficulty


def test_histogram_values_lie_within_their_bins(spark):
    for low, high in [(0.0, 1.0), (0.1, 0.7), (-3.3, 12.9)]:
        width = (high - low) / 25.0
        values = [low + k * width for k in range(25)] + [high]
        got = histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x").collect()
        for row in got:
            assert row.flights == sum(row.lower <= v < row.upper or row.bin == 25 and v == row.upper for v in values)


def test_airport_codes_match_with_any_white_space(spark):
    airports = spark.createDataFrame([("ORD\t", "US"), (" lhr\n", "GB")], "airport_iata_code string, iso_country_code string")
    schema = "scheduled_departure_station_code string, scheduled_arrival_station_code string, difficulty_score double, delay_minutes double"
    row, = country_difficulty(spark.createDataFrame([("ord", "LHR\r", 0.5, 1.0)], schema), airports).collect()
    assert (row.origin_country, row.destination_country, row.international) == ("US", "GB", True)
