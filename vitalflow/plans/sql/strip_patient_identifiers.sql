-- Patients without identifying and demographic columns.
SELECT Id, BIRTHDATE, GENDER, HEALTHCARE_EXPENSES, HEALTHCARE_COVERAGE FROM patients
