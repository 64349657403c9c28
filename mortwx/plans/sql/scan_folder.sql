SELECT file_id, folder, file_name FROM selected_files
