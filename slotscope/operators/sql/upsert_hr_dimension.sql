SELECT k AS user_email, arg_max_null(user_name, o) AS user_name, arg_max_null(director_email, o) AS director_email,
       arg_max_null(director_name, o) AS director_name, arg_max_null(cost_center, o) AS cost_center, max(updated_at) AS updated_at
FROM (SELECT lower(trim(user_email)) AS k, *, (updated_at, user_email, director_email) AS o FROM employee_hierarchy
      WHERE user_email IS NOT NULL)
GROUP BY k
