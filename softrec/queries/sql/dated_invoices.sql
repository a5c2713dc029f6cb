SELECT *,
       if(regexp_full_match(purchase_date, '\d{4}-\d\d-\d\d') AND purchase_date >= '0001',
          try_cast(purchase_date AS DATE), NULL) AS purchase_day,
       if(isfinite(price), price, NULL) AS paid
FROM invoices
