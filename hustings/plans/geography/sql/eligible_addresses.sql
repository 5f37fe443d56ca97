SELECT * FROM addresses WHERE postal_code NOT ILIKE 'SW1%'
