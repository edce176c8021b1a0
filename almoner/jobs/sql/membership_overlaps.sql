SELECT * FROM membership_pairs
