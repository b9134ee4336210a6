-- The first result of each usable response.
SELECT * FROM judged_results WHERE result_index = 0
