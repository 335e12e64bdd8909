SELECT count(*) AS total FROM commitments_view
