-- Lines per 10-second interval of file landing time, intervals aligned to the epoch.
select make_timestamp((epoch_us(file_modified_at) // 10000000) * 10000000) as window_start, count(*) as n
from feed_lines
group by 1
