-- Mean arrival delay of each route against its reverse, airport_a < airport_b.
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
  select origin, dest, avg(arr_delay) as mean
  from flights
  where origin is not null and dest is not null and arr_delay is not null
  group by origin, dest
)
select a.origin as airport_a, a.dest as airport_b, a.mean as mean_ab, b.mean as mean_ba,
       a.mean - b.mean as difference
from m a join m b on a.origin = b.dest and a.dest = b.origin
where a.origin < a.dest
