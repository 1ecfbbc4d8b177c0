-- Passengers, freight and mail per directed route.
select origin, dest, sum(cast(nullif(regexp_extract(passengers, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double)) as passengers, sum(cast(nullif(regexp_extract(freight, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double)) as freight, sum(cast(nullif(regexp_extract(mail, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double)) as mail
from segment_traffic
group by origin, dest
