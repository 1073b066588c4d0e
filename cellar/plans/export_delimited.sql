-- name,age,height per people row; an absent cell prints as null.
SELECT coalesce(name, 'null') || ',' || coalesce(age, 'null') || ',' || coalesce(height, 'null') AS value
FROM people
