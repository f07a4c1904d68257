-- A whole snapshot of the registrations.
SELECT * FROM data_pendaftaran
