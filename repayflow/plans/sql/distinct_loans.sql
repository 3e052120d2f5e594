SELECT DISTINCT lan FROM loan_dues WHERE lan IS NOT NULL
