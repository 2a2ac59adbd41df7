-- Every charge, with the class of visit that its code bills, if any.
SELECT *, CASE
    WHEN regexp_full_match(rtrim(cpt_code, ' '), '992[04][1-5]|9938[1-7]|9200[24]')
        THEN 'new_patient'
    WHEN regexp_full_match(
        rtrim(cpt_code, ' '), '9921[1-5]|9939[1-7]|994[24][1-3]|9201[24]|99024|9949[56]')
        THEN 'follow_up'
    END AS patient_status
FROM charges
