SELECT
    trip_id AS record_id,
    COLUMNS('_dt$|_key$|_name$|_desc$|^passenger_|^store_|^is_|^pu_|^do_|minutes|mph'),
    COLUMNS('distance|amount|extra|tax|_fee|^(improvement|congestion|total)_surcharge')
FROM staged_editions
WHERE edition = 'processed'
