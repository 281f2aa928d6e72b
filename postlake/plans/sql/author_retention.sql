WITH weeks AS (
    SELECT author, date_trunc('week', {{created_day}})::DATE AS week_start
    FROM stored_posts
    WHERE author NOT IN ('', '[deleted]') AND created_utc > 0),
members AS (
    SELECT author, min(week_start) AS cohort_week,
           count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM weeks
    GROUP BY author)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT author) AS active_authors, cohort_size,
       active_authors / cohort_size AS retention
FROM weeks JOIN members USING (author)
GROUP BY cohort_week, week_start, cohort_size
