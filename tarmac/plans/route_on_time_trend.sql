-- Monthly on-time share per route and its change from the route's previous month present.
with flights as (
  select origin, dest, carrier, tail_num, crs_dep_time, cancelled,
         case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try_cast(flight_date as date) end as flight_date,
         dep_time,
         cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as dep_delay,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as arr_delay
  from ontime
)
, m as (
  select origin, dest, cast(year(flight_date) * 100 + month(flight_date) as integer) as month,
         count(*) as flights,
         sum(case when arr_delay <= 0 then 1 else 0 end) / count(*) as on_time_share
  from flights
  where origin is not null and dest is not null and flight_date is not null and arr_delay is not null
  group by 1, 2, 3
)
select origin, dest, month, flights, on_time_share,
       on_time_share - lag(on_time_share) over (partition by origin, dest order by month) as change
from m
