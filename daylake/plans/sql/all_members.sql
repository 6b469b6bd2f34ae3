-- The whole member table, unchanged.
SELECT member_id, nickname, country, grade, signup_at, updated_at, deleted_at, marketing_opt_in FROM members
