-- Average passengers per operated flight, per route and month.
with flights as (
  select origin, dest, carrier, tail_num, crs_dep_time, cancelled,
         case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try_cast(flight_date as date) end as flight_date,
         dep_time,
         cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as dep_delay,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as arr_delay
  from ontime
)
, seg as (
  select origin, dest, cast(nullif(regexp_extract(month, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as month, sum(cast(nullif(regexp_extract(passengers, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double)) as passengers
  from segment_traffic
  where origin is not null and dest is not null and cast(nullif(regexp_extract(month, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) is not null
  group by 1, 2, 3
), fl as (
  select origin, dest, cast(month(flight_date) as integer) as month, count(*) as flights
  from flights
  where origin is not null and dest is not null and flight_date is not null
    and coalesce(cast(nullif(regexp_extract(cancelled, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) = 1, false) = false
  group by 1, 2, 3
)
select seg.origin, seg.dest, seg.month, seg.passengers, fl.flights, seg.passengers / fl.flights as passengers_per_flight
from seg join fl on seg.origin = fl.origin and seg.dest = fl.dest and seg.month = fl.month
where seg.passengers is not null
