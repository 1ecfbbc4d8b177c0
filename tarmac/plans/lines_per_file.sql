-- Per text file: landing time, lines, distinct lines, empty lines and longest line.
select source_file, max(file_modified_at) as file_modified_at, count(*) as lines,
       count(distinct value) as distinct_lines,
       cast(sum(case when value = '' then 1 else 0 end) as bigint) as empty_lines,
       cast(max(length(value)) as integer) as max_length
from feed_lines
group by source_file
