-- Stored route means against current ones: new, stale, changed or same.
with flights as (
  select origin, dest, carrier, tail_num, crs_dep_time, cancelled,
         case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try_cast(flight_date as date) end as flight_date,
         dep_time,
         cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as dep_delay,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as arr_delay
  from ontime
)
, cur as (
  select origin || ',' || dest as trip, avg(dep_delay) as current
  from flights
  where dep_delay is not null and origin is not null and dest is not null
  group by origin, dest
), st as (
  select trip,
         cast(nullif(regexp_extract(average_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as stored
  from route_items
)
select coalesce(st.trip, cur.trip) as trip, st.stored, cur.current,
       case when st.trip is null then 'new'
            when cur.trip is null then 'stale'
            when st.stored is null then 'changed'
            when abs(st.stored - cur.current) > 1e-9 * greatest(abs(st.stored), abs(cur.current)) then 'changed'
            else 'same' end as status
from st full outer join cur on st.trip = cur.trip
