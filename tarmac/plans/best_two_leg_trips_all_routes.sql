-- Best two-leg trip per start date for every start, via and end: all pairs, then the minimum.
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
  select origin, dest, flight_date, carrier, dep_time, cast(trunc(arr_delay) as bigint) as delay,
         cast(nullif(regexp_extract(dep_time, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as dep
  from flights
  where arr_delay is not null and carrier is not null and flight_date is not null
    and origin is not null and dest is not null
)
, pairs as (
  select a.origin || ',' || a.dest || ',' || b.dest || ',' || strftime(a.flight_date, '%Y-%m-%d') as trip,
         a.delay + b.delay as total_delay, a.carrier as carrier1, a.dep_time as dep_time1,
         b.carrier as carrier2, b.dep_time as dep_time2
  from legs a
  join legs b on b.origin = a.dest and b.flight_date = a.flight_date + 2
  where a.dep < 1200 and b.dep > 1200
)
select trip, total_delay, carrier1, dep_time1, carrier2, dep_time2
from (select *, row_number() over (partition by trip order by total_delay, carrier1, dep_time1, carrier2, dep_time2) as rn
      from pairs)
where rn = 1
