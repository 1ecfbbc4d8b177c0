-- Runs of two or more late legs of one aircraft and date.
with once as (
  select distinct * exclude (source_file, file_modified_at) from ontime
), f as (
  select tail_num, origin, dest, case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(flight_date as date) end as flight_date,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as delay,
         cast(nullif(regexp_extract(crs_dep_time, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as crs
  from once
), legs as (
  select *, row_number() over (partition by tail_num, flight_date order by crs % 2400, origin, dest, delay) as place
  from f
  where tail_num is not null and origin is not null and dest is not null and flight_date is not null
    and delay is not null and crs between 0 and 2400
), late as (
  select *, place - row_number() over (partition by tail_num, flight_date order by place) as run
  from legs where delay >= 15
), runs as (
  select tail_num, flight_date, run, count(*) as legs, arg_min(origin, place) as start_airport,
         arg_min(delay, place) as first_delay, arg_max(delay, place) as last_delay
  from late group by 1, 2, 3 having count(*) >= 2
)
select tail_num, flight_date, cast(row_number() over (partition by tail_num, flight_date order by run) as integer) as chain,
       legs, start_airport, first_delay, last_delay
from runs
