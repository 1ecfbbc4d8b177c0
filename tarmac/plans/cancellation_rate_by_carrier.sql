-- Per carrier, flights with a readable cancelled flag, those cancelled, and the share.
with c as (
  select carrier,
         cast(nullif(regexp_extract(cancelled, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as v
  from ontime
)
select carrier, count(*) as flights, cast(sum(case when v = 1 then 1 else 0 end) as bigint) as cancelled,
       sum(case when v = 1 then 1 else 0 end) / count(*) as rate
from c where v is not null
group by carrier
