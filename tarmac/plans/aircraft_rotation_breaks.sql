-- Legs whose origin differs from where the same aircraft last landed.
with flights as (
  select origin, dest, carrier, tail_num, crs_dep_time, cancelled,
         case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try_cast(flight_date as date) end as flight_date,
         dep_time,
         cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as dep_delay,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as arr_delay
  from ontime
)
, legs as (
  select distinct tail_num, flight_date, dep_time, origin, dest, cast(nullif(regexp_extract(dep_time, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as dep_num
  from flights
  where tail_num is not null and origin is not null and dest is not null and flight_date is not null
    and cast(nullif(regexp_extract(dep_time, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) is not null
), o as (
  select *, lag(dest) over (partition by tail_num order by flight_date, dep_num, origin, dest, dep_time) as prev_dest
  from legs
)
select tail_num, flight_date, dep_time, origin, dest, prev_dest
from o where prev_dest is not null and origin <> prev_dest
