-- Trips of each requested route and start date that no other beats on delay and arrival: all pairs compared.
with flights as (
  select origin, dest, carrier, tail_num, crs_dep_time, cancelled, arr_time,
         case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try_cast(flight_date as date) end as flight_date,
         dep_time,
         cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as dep_delay,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as arr_delay
  from ontime
)
, legs as (
  select origin, dest, flight_date, carrier, dep_time, cast(trunc(arr_delay) as bigint) as delay,
         cast(nullif(regexp_extract(arr_time, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as arr,
         cast(nullif(regexp_extract(dep_time, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as dep
  from flights
  where arr_delay is not null and carrier is not null and flight_date is not null
    and origin is not null and dest is not null
)
, routes as (select distinct start_airport as s, via_airport as v, end_airport as e from trip_requests)
, pairs as (
  select a.origin || ',' || a.dest || ',' || b.dest || ',' || strftime(a.flight_date, '%Y-%m-%d') as trip,
         a.delay + b.delay as total_delay, a.carrier as carrier1, a.dep_time as dep_time1,
         b.carrier as carrier2, b.dep_time as dep_time2,
         cast(b.arr // 100 * 60 + b.arr % 100 + case when b.arr < b.dep then 1440 else 0 end as integer) as arrival
  from routes r
  join legs a on a.origin = r.s and a.dest = r.v and a.dep < 1200
  join legs b on b.origin = r.v and b.dest = r.e and b.dep > 1200 and b.flight_date = a.flight_date + 2
    and b.dep <= 2400 and b.dep % 100 < 60 and b.arr between 0 and 2400 and b.arr % 100 < 60
)
, named as (
  select *, row_number() over (partition by trip, total_delay, arrival order by carrier1, dep_time1, carrier2, dep_time2) as rn
  from pairs
)
select trip, total_delay, arrival, carrier1, dep_time1, carrier2, dep_time2
from named n
where rn = 1 and not exists (
  select 1 from pairs p
  where p.trip = n.trip and p.total_delay <= n.total_delay and p.arrival <= n.arrival
    and (p.total_delay < n.total_delay or p.arrival < n.arrival))
