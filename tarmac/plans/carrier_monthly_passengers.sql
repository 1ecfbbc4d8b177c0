-- Passengers and segment rows per carrier, year and month.
with r as (
  select carrier, cast(nullif(regexp_extract(year, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as year, cast(nullif(regexp_extract(month, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as month, cast(nullif(regexp_extract(passengers, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as passengers
  from segment_traffic
)
select carrier, year, month, sum(passengers) as passengers, count(*) as segments
from r where year is not null and month is not null
group by carrier, year, month
