-- One row per missing or misspelt code: tidied if that makes it valid, else the only valid code of the same airline or city.
with codes as (
  select source_file, 'carrier' as field, carrier as raw, airline_id as owner, '[A-Z0-9]{2}' as form from ontime
  union all select source_file, 'origin', origin, origin_city_name, '[A-Z0-9]{3}' from ontime
  union all select source_file, 'dest', dest, dest_city_name, '[A-Z0-9]{3}' from ontime
),
only_codes as (
  select field = 'carrier' as airline, owner, min(raw) as code
  from codes
  where owner is not null and regexp_full_match(raw, form)
  group by 1, 2
  having count(distinct raw) = 1
),
tidied as (
  select *, upper(trim(raw, chr(32) || chr(9) || chr(10) || chr(13))) as tidy
  from codes
  where raw is null or not regexp_full_match(raw, form)
)
select source_file, field, raw, case when regexp_full_match(tidy, form) then tidy else code end as repaired
from tidied t left join only_codes o on o.owner = t.owner and o.airline = (t.field = 'carrier')
