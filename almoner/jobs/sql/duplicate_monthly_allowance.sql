SELECT * FROM repeated_allowances
