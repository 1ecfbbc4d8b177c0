"""Fixed schemas of the delivered record files.

Delivered CSV files carry a header line, but fields are bound by position,
never by header name, and the schema is never inferred. Every field is read as
text; the analyses parse the few they use (see ``tarmac.functions``).
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# The 76 fields of an on-time flight record, in file order, in lower snake
# case. The last field has no name in the files (lines end in a comma); it is
# called "trailing" here and dropped on read.
FLIGHT_FIELDS = [
    "year", "quarter", "month", "day_of_month", "day_of_week", "flight_date",
    "unique_carrier", "airline_id", "carrier", "tail_num", "flight_num",
    "origin", "origin_city_name", "origin_state", "origin_state_fips",
    "origin_state_name", "origin_wac",
    "dest", "dest_city_name", "dest_state", "dest_state_fips",
    "dest_state_name", "dest_wac",
    "crs_dep_time", "dep_time", "dep_delay", "dep_delay_minutes", "dep_del15",
    "departure_delay_groups", "dep_time_blk", "taxi_out", "wheels_off",
    "wheels_on", "taxi_in", "crs_arr_time", "arr_time", "arr_delay",
    "arr_delay_minutes", "arr_del15", "arrival_delay_groups", "arr_time_blk",
    "cancelled", "cancellation_code", "diverted", "crs_elapsed_time",
    "actual_elapsed_time", "air_time", "flights", "distance", "distance_group",
    "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay", "first_dep_time", "total_add_gtime",
    "longest_add_gtime", "div_airport_landings", "div_reached_dest",
    "div_actual_elapsed_time", "div_arr_delay", "div_distance",
    "div1_airport", "div1_wheels_on", "div1_total_gtime", "div1_longest_gtime",
    "div1_wheels_off", "div1_tail_num",
    "div2_airport", "div2_wheels_on", "div2_total_gtime", "div2_longest_gtime",
    "div2_wheels_off", "div2_tail_num",
    "trailing",
]

# The 32 fields of a segment statistics record (passengers, freight and mail
# by carrier, route, month and service class), in file order.
SEGMENT_FIELDS = [
    "passengers", "freight", "mail", "distance", "unique_carrier", "airline_id",
    "unique_carrier_name", "unique_carrier_entity", "region", "carrier",
    "carrier_name", "carrier_group", "carrier_group_new",
    "origin", "origin_city_name", "origin_city_num", "origin_state_abr",
    "origin_state_fips", "origin_state_nm", "origin_wac",
    "dest", "dest_city_name", "dest_city_num", "dest_state_abr",
    "dest_state_fips", "dest_state_nm", "dest_wac",
    "year", "quarter", "month", "distance_group", "class",
]

# Columns a loader adds to every delivered record: where it came from and when
# that file landed.
INGEST_FIELDS = ["source_file", "file_modified_at"]


def text_schema(fields) -> StructType:
    return StructType([StructField(name, StringType(), True) for name in fields])


FLIGHT_SCHEMA = text_schema(FLIGHT_FIELDS)
SEGMENT_SCHEMA = text_schema(SEGMENT_FIELDS)
