-- Final state of the streamed storage per seller, day and SKU.
SELECT * FROM {{storage_by_sku}}
