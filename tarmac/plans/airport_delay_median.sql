-- Exact median and 90th percentile of departure delay per origin.
with flights as (
  select origin, dest, carrier, tail_num, crs_dep_time, cancelled,
         case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try_cast(flight_date as date) end as flight_date,
         dep_time,
         cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as dep_delay,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as arr_delay
  from ontime
)
select origin, count(*) as flights,
       quantile_cont(dep_delay, 0.5) as median, quantile_cont(dep_delay, 0.9) as p90
from flights
where origin is not null and dep_delay is not null
group by origin
