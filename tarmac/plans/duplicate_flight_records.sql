-- Flight records delivered more than once, with copies and distinct files.
select flight_date, carrier, flight_num, origin, dest, crs_dep_time,
       count(*) as copies, count(distinct source_file) as files
from ontime
group by year, quarter, month, day_of_month, day_of_week, flight_date, unique_carrier, airline_id, carrier, tail_num, flight_num, origin, origin_city_name, origin_state, origin_state_fips, origin_state_name, origin_wac, dest, dest_city_name, dest_state, dest_state_fips, dest_state_name, dest_wac, crs_dep_time, dep_time, dep_delay, dep_delay_minutes, dep_del15, dep_time_blk, taxi_out, wheels_off, wheels_on, taxi_in, crs_arr_time, arr_time, arr_delay, arr_delay_minutes, arr_del15, arr_time_blk, cancelled, cancellation_code, diverted, crs_elapsed_time, actual_elapsed_time, air_time, flights, distance, distance_group, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, div_airport_landings, div1_airport, "trailing"
having count(*) >= 2
