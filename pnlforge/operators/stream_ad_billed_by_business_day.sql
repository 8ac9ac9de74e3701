-- Final state of the streamed billed advertising per seller and business day.
SELECT * FROM {{ad_billed_total}}
