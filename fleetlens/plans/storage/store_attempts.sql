SELECT DISTINCT *, timezone('UTC', attempted_at)::DATE AS day FROM attempts
