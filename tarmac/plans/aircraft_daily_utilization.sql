-- Per aircraft and flight date: distinct legs flown (not cancelled) and their air minutes.
with l as (
  select tail_num, case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(flight_date as date) end as flight_date, dep_time, origin, dest, max(cast(nullif(regexp_extract(air_time, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double)) as air
  from ontime
  where tail_num is not null and (case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(flight_date as date) end) is not null and cast(nullif(regexp_extract(dep_time, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) is not null
    and not coalesce(cast(nullif(regexp_extract(cancelled, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) = 1, false)
  group by tail_num, case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(flight_date as date) end, dep_time, origin, dest
)
select tail_num, flight_date, count(*) as legs, sum(air) as air_minutes
from l group by tail_num, flight_date
order by legs desc, tail_num, flight_date
