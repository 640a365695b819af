-- Accounts with no statement export.
SELECT account_id, branch, account_number FROM accounts
WHERE account_id NOT IN (SELECT account_id FROM statement_files WHERE account_id IS NOT NULL)
