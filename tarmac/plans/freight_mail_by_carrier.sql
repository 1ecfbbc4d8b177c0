-- Freight and mail per carrier and service class.
select carrier, class, sum(cast(nullif(regexp_extract(freight, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double)) as freight, sum(cast(nullif(regexp_extract(mail, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double)) as mail, count(*) as segments
from segment_traffic
group by carrier, class
