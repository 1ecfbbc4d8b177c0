-- Count of each distinct whole text line.
select value, count(*) as n from feed_lines group by value
