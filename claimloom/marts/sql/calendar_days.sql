-- The days of the reporting calendar.
SELECT DATE '2024-01-01' + number::INTEGER AS date_day FROM range(731) AS days (number)
