SELECT * FROM orphan_payees
