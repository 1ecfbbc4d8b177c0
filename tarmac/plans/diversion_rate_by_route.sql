-- Per directed route: flights with a readable diverted flag, those diverted, and the share.
with r as (select origin, dest, cast(nullif(regexp_extract(diverted, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as v from ontime where origin is not null and dest is not null)
select origin, dest, count(*) as flights, cast(sum(case when v = 1 then 1 else 0 end) as bigint) as diverted,
       sum(case when v = 1 then 1 else 0 end) / count(*) as rate
from r where v is not null
group by origin, dest
