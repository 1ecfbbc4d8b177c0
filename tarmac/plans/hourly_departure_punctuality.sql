-- Per origin and scheduled hour, share of departures 15 or more minutes late.
with flights as (
  select origin, dest, carrier, tail_num, crs_dep_time, cancelled,
         case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try_cast(flight_date as date) end as flight_date,
         dep_time,
         cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as dep_delay,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as arr_delay
  from ontime
)
, t as (
  select origin, dep_delay,
         cast(nullif(regexp_extract(crs_dep_time, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as crs
  from flights
)
select origin, cast((crs // 100) % 24 as integer) as hour, count(*) as departures,
       sum(case when dep_delay >= 15 then 1 else 0 end) / count(*) as late_share
from t
where origin is not null and dep_delay is not null and crs between 0 and 2400
group by origin, hour
