SELECT * FROM responses WHERE endpoint = 'member' AND status = 200
