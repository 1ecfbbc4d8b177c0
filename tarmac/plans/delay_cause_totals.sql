-- Minutes of arrival delay per carrier attributed to each cause.
with c as (
  select carrier,
         cast(nullif(regexp_extract(carrier_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as a,
         cast(nullif(regexp_extract(weather_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as b,
         cast(nullif(regexp_extract(nas_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as c,
         cast(nullif(regexp_extract(security_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as d,
         cast(nullif(regexp_extract(late_aircraft_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as e
  from ontime
)
select carrier,
       coalesce(sum(a), 0) as carrier_minutes, coalesce(sum(b), 0) as weather_minutes,
       coalesce(sum(c), 0) as nas_minutes, coalesce(sum(d), 0) as security_minutes,
       coalesce(sum(e), 0) as late_aircraft_minutes, count(*) as late_flights
from c
where a is not null or b is not null or c is not null or d is not null or e is not null
group by carrier
