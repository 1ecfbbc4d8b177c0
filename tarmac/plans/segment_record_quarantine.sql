-- One row per (raw segment record, problem).
with p as (
  select source_file, origin, dest, month, passengers, [
    case when not coalesce(regexp_full_match(origin, '[A-Z0-9]{3}'), false) then 'bad_origin' end,
    case when not coalesce(regexp_full_match(dest, '[A-Z0-9]{3}'), false) then 'bad_dest' end,
    case when cast(nullif(regexp_extract(passengers, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) is null then 'bad_passengers' end,
    case when not coalesce(cast(nullif(regexp_extract(month, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) between 1 and 12, false) then 'bad_month' end
  ] as reasons
  from segment_traffic
)
select source_file, origin, dest, month, passengers, reason
from (select *, unnest(reasons) as reason from p)
where reason is not null
