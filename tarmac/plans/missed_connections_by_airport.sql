-- Scheduled connections of 30 to 180 minutes per airport, and those that delays broke.
with once as (
  select distinct * exclude (source_file, file_modified_at) from ontime
), f as (
  select origin, dest, case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(flight_date as date) end as day,
         cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as dep_delay,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as arr_delay,
         try_cast(nullif(regexp_extract(crs_dep_time, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as off,
         try_cast(nullif(regexp_extract(crs_arr_time, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as landed
  from once
), timed as (
  select origin, dest, dep_delay, arr_delay, datediff('day', date '1970-01-01', day) * 1440 as midnight,
         off // 100 % 24 * 60 + off % 100 as off, landed // 100 % 24 * 60 + landed % 100 as landed
  from f where day is not null and off between 0 and 2400 and off % 100 < 60 and landed between 0 and 2400 and landed % 100 < 60
), a as (
  select dest as airport, midnight + landed + case when landed < off then 1440 else 0 end as t, arr_delay as late
  from timed where dest is not null and arr_delay is not null
), d as (
  select origin as airport, midnight + off as t, dep_delay as late
  from timed where origin is not null and dep_delay is not null
)
select a.airport, count(*) as connections, count(*) filter (where d.t - a.t + d.late - a.late < 30) as missed,
       count(*) filter (where d.t - a.t + d.late - a.late < 30) / count(*) as missed_share
from a join d on a.airport = d.airport and d.t between a.t + 30 and a.t + 180
group by 1
