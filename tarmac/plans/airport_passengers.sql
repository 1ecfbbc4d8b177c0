-- Passengers per origin airport, each figure truncated to a whole number first; largest first.
select origin as airport, cast(sum(cast(trunc(cast(nullif(regexp_extract(passengers, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double)) as bigint)) as bigint) as passengers
from segment_traffic
group by origin
order by passengers desc nulls last, airport asc nulls last
