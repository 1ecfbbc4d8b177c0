-- Canonical segment rows: raw codes and the parsed passenger figure.
select origin, dest,
       cast(nullif(regexp_extract(passengers, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as passengers
from segment_traffic
