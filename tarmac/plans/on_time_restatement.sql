-- Monthly on-time share per carrier, as first published and after all files landed.
with once as (
  select * exclude (source_file, file_modified_at), min(file_modified_at) as landed
  from ontime group by all
), f as (
  select carrier, landed, case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(flight_date as date) end as d,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as delay
  from once
), g as (
  select cast(year(d) * 100 + month(d) as integer) as month, carrier, delay,
         coalesce(date_diff('day', last_day(d), cast(landed as date)) <= 30, false) as early
  from f where d is not null and delay is not null
)
select month, carrier, count(*) filter (early) as first_flights, count(*) as final_flights,
       avg(cast(delay <= 0 as integer)) filter (early) as first_on_time, avg(cast(delay <= 0 as integer)) as final_on_time
from g group by month, carrier
