-- Days of the week (ISO, 1 is Monday) ranked by the share of flights arriving on time or early.
with flights as (
  select origin, dest, carrier, tail_num, crs_dep_time, cancelled,
         case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try_cast(flight_date as date) end as flight_date,
         dep_time,
         cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as dep_delay,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as arr_delay
  from ontime
)
, r as (
  select isodow(flight_date) as day_of_week, count(*) as flights,
         sum(case when arr_delay <= 0 then 1 else 0 end) / count(*) as performance
  from flights where arr_delay is not null and flight_date is not null
  group by isodow(flight_date)
)
select cast(day_of_week as integer) as day_of_week, flights, performance,
       cast(row_number() over (order by performance desc, day_of_week) as integer) as rank
from r
