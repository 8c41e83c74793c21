SELECT request_id, first_value(request_id) OVER copies AS first_request_id,
    row_number() OVER copies AS copy_no,
    epoch_us(received_at) - epoch_us(lag(received_at) OVER copies) AS gap_us
FROM {{published requests}}
WINDOW copies AS (
    PARTITION BY patient_id, modality, study_date, slice_thickness, device_id
    ORDER BY received_at, request_id
)
QUALIFY copy_no > 1
