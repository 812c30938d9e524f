-- Users with hashed ids and no direct identifiers.
SELECT sha256(CAST(user_id AS VARCHAR)) AS user_hash, country, age, gender, segment, signed_up_at
FROM social_users
