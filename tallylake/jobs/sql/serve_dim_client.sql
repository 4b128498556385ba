SELECT _id AS id_client, nom, email, pays, $iso(date_inscription) AS date_inscription, note,
       $iso(latest) AS latest_written_at
FROM (SELECT *, max(_written_at) OVER () AS latest FROM served_clients)
