-- Each carrier's share of passengers leaving each airport, ranked within the airport.
with r as (
  select origin as airport, carrier, cast(nullif(regexp_extract(passengers, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as p from segment_traffic where origin is not null
), per as (
  select airport, carrier, sum(p) as passengers from r where p is not null group by airport, carrier
), t as (
  select *, sum(passengers) over (partition by airport) as total from per
)
select airport, carrier, passengers, passengers / total as share,
       cast(row_number() over (partition by airport order by passengers / total desc, carrier asc nulls last) as integer) as rank
from t where total <> 0
