SELECT response_id, result_index, user_id, nationality, street, postcode, email, reject_reason FROM judged_results
