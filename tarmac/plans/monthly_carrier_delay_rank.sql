-- Carriers ranked each month by mean arrival delay, least first; equal means share a rank.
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
  select cast(year(flight_date) * 100 + month(flight_date) as integer) as month, carrier,
         count(*) as flights, avg(arr_delay) as mean_delay
  from flights
  where carrier is not null and flight_date is not null and arr_delay is not null
  group by 1, 2
)
select month, carrier, flights, mean_delay,
       cast(rank() over (partition by month order by mean_delay) as integer) as rank
from m
