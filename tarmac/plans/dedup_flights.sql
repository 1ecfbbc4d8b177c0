-- Canonical flights, each record collapsed to its earliest delivery.
with f as (
  select arg_min(source_file, (file_modified_at, source_file)) as source_file,
         min(file_modified_at) as file_modified_at,
         first(origin) as origin, first(dest) as dest, first(carrier) as carrier,
         first(flight_date) as flight_date, first(dep_time) as dep_time,
         first(dep_delay) as dep_delay, first(arr_delay) as arr_delay
  from ontime
  group by year, quarter, month, day_of_month, day_of_week, flight_date, unique_carrier, airline_id, carrier, tail_num, flight_num, origin, origin_city_name, origin_state, origin_state_fips, origin_state_name, origin_wac, dest, dest_city_name, dest_state, dest_state_fips, dest_state_name, dest_wac, crs_dep_time, dep_time, dep_delay, dep_delay_minutes, dep_del15, dep_time_blk, taxi_out, wheels_off, wheels_on, taxi_in, crs_arr_time, arr_time, arr_delay, arr_delay_minutes, arr_del15, arr_time_blk, cancelled, cancellation_code, diverted, crs_elapsed_time, actual_elapsed_time, air_time, flights, distance, distance_group, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, div_airport_landings, div1_airport, "trailing"
)
select origin, dest, carrier, case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(flight_date as date) end as flight_date, dep_time,
       cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as dep_delay, cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as arr_delay, source_file, file_modified_at
from f
