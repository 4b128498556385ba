SELECT DISTINCT date, day(date)::INT AS day, week(date)::INT AS week, month(date)::INT AS month,
       year(date)::INT AS year
FROM facts
WHERE date IS NOT NULL
