-- Passengers per airport, crediting each segment row to its origin and its destination.
with w as (select origin, dest, cast(trunc(cast(nullif(regexp_extract(passengers, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double)) as bigint) as p from segment_traffic),
e as (select origin as airport, p from w union all select dest, p from w)
select airport, cast(sum(p) as bigint) as passengers
from e
group by airport
