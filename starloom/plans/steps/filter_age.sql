SELECT response_id, age FROM first_profiles WHERE age IS NULL OR age >= 0
